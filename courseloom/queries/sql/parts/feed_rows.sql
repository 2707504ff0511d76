FROM {{market_rows header_feed}} UNION ALL BY NAME FROM {{campus_rows}}
