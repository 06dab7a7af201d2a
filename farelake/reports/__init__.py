"""Business and data quality reports over the trips and the daily marts."""
