"""Vehicle marketplace jobs for accounts, brands, models and offers."""
