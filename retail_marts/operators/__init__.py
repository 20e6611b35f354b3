"""Relational operators: silver conformers, gold marts, reports, ranks and checks."""
