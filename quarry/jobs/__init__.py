"""Stand-alone jobs: ``python -m quarry.jobs <job> --input ... --output ...``."""
