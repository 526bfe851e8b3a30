SELECT id,
    if(contains(lower(concat_ws(' ', externalid, type)), 'topup'), 'Topup', NULL) AS topup_mark
FROM addresses
