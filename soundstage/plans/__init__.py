"""Plans: the catalogue load, its reports and the analytics built on them."""
