"""DataFrame operators: taxonomy, national and regional statuses, territories, checks, statistics, search."""
