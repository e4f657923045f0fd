"""DataFrame -> DataFrame operators, grouped by subject.

``quotes`` and ``versions`` hold the market side, ``tweets``, ``posts`` and
``social`` the social side, ``sentiment`` lexicon scoring and labels,
``timeseries`` returns and resampling, ``landing`` the arrival accounting,
``graph`` the iterative graph jobs and ``models`` the learned predictors.
"""
