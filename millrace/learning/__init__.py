"""Machine learning models. Predictive models are trained on earlier rows and evaluated on later ones."""
