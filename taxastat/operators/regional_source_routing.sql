SELECT REGION, source FROM routing
