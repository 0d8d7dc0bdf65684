"""A Spark marketing data warehouse for video, email, social and outreach data across multiple accounts."""

__version__ = "0.2.0"
