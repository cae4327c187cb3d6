"""Reports on unpaid invoices, pickups, audiences and the data quality of reminder inputs."""
