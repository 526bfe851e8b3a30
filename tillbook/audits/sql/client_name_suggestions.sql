-- DuckDB's levenshtein counts bytes, so each pair is first rewritten with one byte per code point.
-- uses: name_mappings
WITH unmapped AS (
    SELECT id AS merchantid, merchantname, lower(trim(merchantname, ' ')) AS typed
    FROM merchants ANTI JOIN name_mappings ON manual_name = merchantname
    WHERE merchantname IS NOT NULL
), pairs AS (
    SELECT *, lower(trim(manual_name, ' ')) AS known,
        list_distinct(string_split(typed || known, '')) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string([chr(CAST(n AS INTEGER)) FOR n IN range(1, len(letters) + 1)], '') AS narrow
    FROM unmapped JOIN name_mappings ON levenshtein(typed, lower(trim(manual_name, ' '))) <= 8
    WHERE registered_company_name IS NOT NULL
), nearest AS (
    SELECT merchantid, manual_name, registered_company_name,
        levenshtein(translate(typed, wide, narrow), translate(known, wide, narrow)) AS edits
    FROM pairs
    WHERE edits <= 2
    QUALIFY row_number() OVER (
        PARTITION BY merchantid ORDER BY edits, manual_name, registered_company_name
    ) = 1
)
SELECT merchantid, merchantname, manual_name, registered_company_name,
    CAST(edits AS INTEGER) AS distance,
    (SELECT count(*) FROM payments p WHERE p.merchantid = u.merchantid) AS payments
FROM unmapped u LEFT JOIN nearest USING (merchantid)
