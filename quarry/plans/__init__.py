"""Reports and analyses built from DataFrame operations over the trip and warehouse tables."""
