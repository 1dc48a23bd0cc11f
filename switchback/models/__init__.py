"""Models trained on recorded activities. `switchback.plans.training` fits, saves and evaluates them."""
