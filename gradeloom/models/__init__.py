"""Statistical models of grades. All fitting runs on Spark; only a few scalars are collected to the driver."""
