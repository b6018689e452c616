"""Reports on the warehouse and the mart: subtotals, rankings, trends and estimates."""
