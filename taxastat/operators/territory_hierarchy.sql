SELECT REGION, parent, departments, CAST(len(departments) AS INTEGER) AS n_departments FROM hierarchy
