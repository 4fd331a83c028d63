"""Agency entity resolution and statistical models of ridership and cost."""
