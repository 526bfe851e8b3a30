FROM payments WHERE starts_with(merchantid, 'PM-00CR')
