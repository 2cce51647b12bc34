"""Distance joins and operators built on them. All are exact, including across the antimeridian and at the poles."""
