"""Published tables and the jobs that assemble, render and write them."""
