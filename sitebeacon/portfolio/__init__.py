"""The hierarchy of projects, aliases and master projects."""
