"""flightfold: flight-schedule snapshots folded into departure and arrival histories on Spark."""
