"""Named queries and jobs that compose the operators over input tables and lake folders."""
