"""Standalone Bronze, Silver and Gold steps, for inspecting a rule's effect on real data before changing it."""
