"""Plans that assemble operators over a set of input tables."""
