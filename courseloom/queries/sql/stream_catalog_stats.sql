WITH merged AS {{catalog_after_market_import}} FROM {{stats_of merged}}
