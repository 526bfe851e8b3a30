-- uses: revenue_fact
SELECT transactionid, datetime, transaction_type, sub_type, client FROM revenue_fact
