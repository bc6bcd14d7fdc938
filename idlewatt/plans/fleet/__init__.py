"""Fleet-wide reports: trends, rankings, distributions and groups of related plants."""
