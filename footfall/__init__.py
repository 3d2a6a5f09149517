"""footfall: presence and audience analytics on Spark.

Sensors hear Wi-Fi probe requests from phones.  From those records this
package works out which devices are present at each sensor, joins them to a
registry of people and places, keeps a visit history, counts each site's
audience by person type, turns the shares into display slots and builds the
playlists that public screens show.  Every job is a DataFrame transformation
that Catalyst plans and Spark distributes; the same operators serve stored
tables and Structured Streaming.
"""

__version__ = "0.1.0"
