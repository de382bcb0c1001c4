"""Whole-mart plans: build every layer in dependency order, publish the
report views, and replay the build schedule."""
