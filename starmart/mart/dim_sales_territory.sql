WITH territory AS (
    SELECT *, coalesce(MAP {'US': 'United States', 'CA': 'Canada', 'FR': 'France', 'DE': 'Germany', 'AU': 'Australia',
                            'GB': 'Great Britain'}[country_region_code], 'Error') AS sales_country
    FROM sales_territory
)
SELECT territory_id, name AS sales_territory, country_region_code AS country_code, sales_country,
       territory_group AS sales_group
FROM territory
