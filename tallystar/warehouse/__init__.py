"""Build, store and incrementally update the dimension and fact tables of the sales star schema."""
