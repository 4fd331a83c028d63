"""A transit ridership and operating-cost warehouse on Apache Spark."""
