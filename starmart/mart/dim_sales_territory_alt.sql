SELECT territory_id, name AS sales_territory, country_region_code AS country_code,
       MAP {'US': 'United States', 'CA': 'Canada', 'FR': 'France', 'DE': 'Germany', 'AU': 'Australia',
            'GB': 'United Kindom'}[country_region_code] AS sales_country,
       territory_group AS sales_group
FROM sales_territory
