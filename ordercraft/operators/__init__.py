"""Loading, validation, mutations, audit and customer maintenance."""
