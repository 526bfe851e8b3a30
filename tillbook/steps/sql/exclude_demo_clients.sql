-- uses: join_merchants
FROM join_merchants WHERE contains(lower(client), 'demo') IS NOT TRUE
