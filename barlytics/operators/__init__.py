"""Single-step DataFrame transformations, composable with ``DataFrame.transform``."""
