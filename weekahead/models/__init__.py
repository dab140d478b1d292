"""Models that predict next week's return. Training is distributed, and only parameters are collected to the driver."""
