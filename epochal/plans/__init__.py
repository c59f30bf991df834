"""Named queries and jobs over a dataset folder, with reference SQL where the answer is fixed."""
