SELECT customer_id, coalesce(person_type, 'NA') AS person_type,
       if(store.name IS NULL, person_id, store_id) AS sold_to_id,
       if(store.name IS NULL, first_name || ' ' || last_name, store.name) AS sold_to_cust,
       (store.name IS NOT NULL)::INT AS store_flag
FROM sales_customer
LEFT JOIN person ON person.business_entity_id = person_id
LEFT JOIN store ON store.business_entity_id = store_id
