"""Feature engineering, predictive models and treatment effect estimation."""
