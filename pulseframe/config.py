"""Fixed parameters of the signal analysis.

The numbers below define what every job computes; change them only together
with the data they describe (for example, another sampling rate needs other
filter coefficients).
"""

from __future__ import annotations

# ECG sampling rate in samples per second; a gap of g samples lasts g * 2 ms.
SAMPLE_RATE = 500
MS_PER_SAMPLE = 1000.0 / SAMPLE_RATE

# One analysis frame: 5 seconds of ECG.
FRAME_LEN = 2500

# ABP arrives at 125 samples per second: one value per four ECG samples,
# so an ABP frame of the same 5 seconds holds 625 values.
ABP_REPEAT = 4
ABP_FRAME_LEN = FRAME_LEN // ABP_REPEAT

# Nominal samples per message on each topic.
ECG_TOPIC = "ecg-frames"
BP_TOPIC = "bp-frames"
NOMINAL_SAMPLES = {ECG_TOPIC: FRAME_LEN, BP_TOPIC: ABP_FRAME_LEN}

# A local extremum of the conditioned signal is an R peak when its amplitude
# is strictly above this level.
R_THRESHOLD = 0.8

# Heart rates outside [HR_MIN, HR_MAX] bpm make a frame unusable.
HR_MIN = 40.0
HR_MAX = 200.0

# Number of RR intervals kept as a subject's variability history.
RR_HISTORY = 50

# The stress counter rises when variability falls below this share of the
# previous frame's variability.
HRV_DROP_RATIO = 0.95

# Coefficients of the fourth-order recursive band-pass filter (0.5 to 50 Hz
# at 500 samples per second):
#   y[i] = x[i] - 2*x[i-2] + x[i-4]
#          + A1*y[i-1] - A2*y[i-2] + A3*y[i-3] - A4*y[i-4]
FILTER_A1 = 3.144678457118267
FILTER_A2 = 3.708154150310699
FILTER_A3 = 1.979871143227762
FILTER_A4 = 0.416406129287192

# Heart-risk factors, in scoring order: (flag, a, b).  A factor contributes
# a / (a + b) when its flag is true and b / (a + b) when it is false.
RISK_FACTORS = (
    ("high_hr", 12.9, 11.9),
    ("qrs_over_100", 12.9, 10.0),
    ("qrs_over_120", 13.3, 10.6),
    ("long_qt", 10.8, 9.3),
    ("st_elevation", 18.9, 10.7),
    ("inverted_t", 8.8, 3.8),
)
RISK_FLAGS = tuple(name for name, _, _ in RISK_FACTORS)
