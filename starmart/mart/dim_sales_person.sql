SELECT business_entity_id AS sales_person_id, first_name || ' ' || last_name AS sales_person, person_type
FROM person SEMI JOIN sales_person USING (business_entity_id)
UNION ALL SELECT -99, 'No SalesPerson', 'NS'
