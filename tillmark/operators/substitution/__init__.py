"""Brand switching and co-purchase analysis for assortment planning."""
