-- uses: join_client_names
SELECT *, coalesce(registered_company_name, merchantname) AS client FROM join_client_names
