SELECT REGION, territory, is_department FROM bridge
