"""Column builders: text rules, group classification and ordered aggregation."""
