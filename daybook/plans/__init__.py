"""Jobs that write the data lake's layers, and the daily run that orchestrates them."""
