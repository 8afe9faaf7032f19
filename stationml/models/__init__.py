"""Settings, fitted models and training code for the three model families."""
