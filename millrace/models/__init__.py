"""The fourteen warehouse models: staging views, intermediate views and the marts that analysts query."""
