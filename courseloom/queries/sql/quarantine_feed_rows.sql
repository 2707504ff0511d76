SELECT feed, row_id, delivery_id, reason, raw FROM {{feed_rows}} WHERE reason IS NOT NULL
