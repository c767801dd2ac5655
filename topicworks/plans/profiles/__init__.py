"""Tables built from the changelog of user discount profiles."""
