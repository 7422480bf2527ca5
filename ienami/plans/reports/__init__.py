"""Business reports for management, appraisers and marketing."""
