"""The airline jobs as DataFrame-in, DataFrame-out functions.

``cleaning`` types and filters the raw inputs, ``facts`` builds the booking fact and mart,
``dashboards`` and ``quality`` aggregate them, ``refresh`` publishes tables, and ``generate``
synthesises raw inputs. ``sql`` holds reference SQL stating what each job returns.
"""
