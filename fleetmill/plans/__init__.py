"""The jobs. Each is a function of a session and a data folder that wires sources, operators and sinks together.

A job that stores tables also takes ``output_dir``; without it, a new folder in the shared folder is used. The
``sql`` folder states in plain SQL what the jobs compute, and the tests hold the jobs to it.
"""
