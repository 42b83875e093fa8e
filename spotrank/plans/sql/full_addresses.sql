SELECT business_id,
       coalesce(address1, '') || chr(10) || coalesce(city, '') || ', ' || coalesce(state, '') || chr(10) || coalesce(zip_code, '') AS full_address
FROM business_catalog
