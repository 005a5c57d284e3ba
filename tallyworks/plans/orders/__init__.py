"""Client orders: four raw feeds, the tables loaded from them and their reports."""
