-- The rows of the client-name sheet that describe merchants.
SELECT manual_name, registered_company_name FROM client_names WHERE sourcename = 'prd-merchants'
