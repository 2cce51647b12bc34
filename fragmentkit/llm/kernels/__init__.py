"""Array kernels that run inside Spark tasks on bounded chunks of data."""
