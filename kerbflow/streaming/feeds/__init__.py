"""The five occupancy feeds, the application that runs them, and operational simulations."""
