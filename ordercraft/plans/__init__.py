"""Reports, analyses, mining, sketches, models and stored results."""
