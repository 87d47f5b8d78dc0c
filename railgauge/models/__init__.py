"""Models trained on Spark. Predictive models support saving, loading and scoring."""
