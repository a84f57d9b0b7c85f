"""creditflow: batch and streaming analytics for phone-credit top-up logs on Apache Spark."""
