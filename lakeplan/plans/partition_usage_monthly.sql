SELECT *, date_trunc('month', fecha)::DATE AS particion FROM usage_records
