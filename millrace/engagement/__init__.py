"""Product usage and customer support metrics, and their relationship to revenue."""
