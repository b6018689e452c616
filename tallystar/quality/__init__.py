"""Source and star schema quality checks and repairs: hierarchies, keys, dropped rows and prices."""
