"""Base views shared by most jobs: billing, payments and exchange rates."""
