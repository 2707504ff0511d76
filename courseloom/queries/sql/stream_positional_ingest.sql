WITH mapped AS {{campus_rows}} FROM {{latest_rows mapped}}
